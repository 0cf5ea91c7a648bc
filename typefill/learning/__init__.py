"""Models trained on the graph and on human labels, complementing the fixed voting algorithm."""
