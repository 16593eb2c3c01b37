"""Shortest paths and connectivity on graphs that are too large for one task.

Road graphs have a large diameter: a search that shuffles once per hop needs hundreds or thousands of shuffles.
These jobs partition the graph into small geographic cells, solve each cell in a task, and repeat on the much
smaller overlay graph that connects the cells. The spatial partitioning affects only performance, never the result.
"""
