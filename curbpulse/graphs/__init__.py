"""Iterative graph algorithms on DataFrames. Nodes and edges are never collected to the driver."""
