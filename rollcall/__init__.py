"""rollcall: campus attendance analytics on Spark.

Reports, rules and repair jobs over accounts, student profiles, events,
registrations, QR check-ins with photo and GPS proof, certificates and on-duty
leave requests.  Every job is a DataFrame plan; see README.md for the list.
"""

from rollcall.sources.tables import Tables, load_table

__all__ = ["Tables", "load_table"]
