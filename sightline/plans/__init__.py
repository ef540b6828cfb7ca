"""The datasets of each product family, built from the generic operators.

Functions here take and return DataFrames; reading inputs and storing outputs is
left to :mod:`sightline.jobs`.
"""
