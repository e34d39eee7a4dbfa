"""Column expressions. All of them run in the JVM, except Unicode normalization.

Arguments are column names or Spark SQL expressions. Functions whose name ends in ``_sql`` return
SQL strings that can be nested in larger expressions and lambdas; the others return a Column.
"""
