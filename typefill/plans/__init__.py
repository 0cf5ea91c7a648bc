"""End-to-end jobs that read inputs and persist outputs.

Each job writes to named subdirectories of `output` and returns its main result read back from
storage. Jobs are idempotent: rerunning one, even after an interruption, produces the same output.
"""
