"""deskpulse: helpdesk ticket analytics on Spark.

Counts what each technician did with tickets in a working week, month or
year, ranks the technicians on a roster by a weighted score, labels
tickets, and writes the ranking as a report table. Every operator is a
DataFrame-in, DataFrame-out transformation built from Spark's own column
expressions, so Catalyst prunes columns, pushes the period filter into the
scan and aggregates partially before each shuffle.
"""

__version__ = "0.1.0"
