"""DataFrame transformations for any table described by a spec.

All are lazy except the multi-pass algorithms in ``graph``, ``namesakes``, ``neighbours`` and
``sequences``, which materialize intermediate results in scratch space.
"""
