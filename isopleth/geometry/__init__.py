"""Planar geometry implemented as joins and aggregations over DataFrames of polygons, edges and points."""
