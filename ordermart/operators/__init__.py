"""DataFrame -> DataFrame operators of the order analytics."""
