"""Column expressions. All use Spark built-ins, so no row ever leaves the JVM.

Building an expression takes one JVM call per node, so the large expressions used in every plan are cached.
"""
