"""End-to-end jobs.

Every public job takes ``(spark, folder)``, reads the named tables it needs
from ``folder`` and returns a DataFrame.  Upper-case ``*_SQL`` constants next
to a job state the same result in DuckDB SQL over the same tables; the tests
compare the two.
"""
