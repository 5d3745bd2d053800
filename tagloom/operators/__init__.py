"""DataFrame-to-DataFrame transformations.

Operators that iterate or detect hot keys trigger Spark jobs eagerly and read their input more than
once. Pass them table scans or the result of ``sources.scratch.materialize``.
"""
