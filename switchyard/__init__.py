"""switchyard: electricity retailer switching analytics on Spark DataFrames.

The library turns the raw switching-case exports of a retailer (cases, step
headers, step details, contracts and their versions, supply points and a few
reference tables) into the monthly switching report a regulator requires,
the per-summary checking exports, case dossiers, data audits and trend
analytics.  Every job is a lazy DataFrame plan; nothing is collected to the
Spark driver except the final single-file report text.
"""

from switchyard.sources.tables import SwitchingTables, load_tables

__all__ = ["SwitchingTables", "load_tables"]
