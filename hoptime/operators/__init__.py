"""DataFrame-to-DataFrame transformations.

Operators take no paths. Some materialize reused intermediate results to a scratch table.
"""
