"""Course, participant and enrollment analytics as Spark DataFrame jobs.

The package turns the data work of a course-enrollment application (dashboard
aggregates, joined listings, accent-blind search, validated batch changes,
credential checks and exports) into set-oriented DataFrame operators that run
on a Spark cluster.  ``matricula.jobs`` exposes one job per query, each taking a
session and the folder that holds the tables.
"""

__all__ = ["schemas", "jobs"]
