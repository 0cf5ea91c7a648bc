"""DataFrame-to-DataFrame transformations.

`lang` is part of every key, so editions are processed independently. Strings are compared byte by
byte, and input rows with a null or empty field are ignored.
"""
