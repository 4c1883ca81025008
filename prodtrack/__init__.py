"""Plan-versus-actual production analytics on Apache Spark.

The package turns a product master, daily schedule workbooks, a cumulative
production sheet and a stream of production declarations into status boards,
completion series, an oldest-first backlog of overdue work and validated,
accumulated production totals.  Every operator is a function from DataFrames
to a DataFrame, so callers compose them into one lazy plan that Catalyst
optimises as a whole.
"""

__version__ = "0.1.0"
