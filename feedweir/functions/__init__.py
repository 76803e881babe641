"""Expressions for text cleaning, JSON handling, type conversion, dates and run statuses.

The payload parsing functions take and return SQL strings (`Sql`). They use deeply nested lambdas, and building such
an expression tree from `Column` objects takes thousands of JVM calls, which adds seconds to every plan.
"""
