"""callgauge: sales-call quality and lost-revenue reports on Spark.

Scored calls arrive as spreadsheet exports (with workbook reports as a
fallback). The package stages those exports, keeps each call's current
version, cleans and types the values, applies the dashboards' filter cascade
and computes funnels, loss estimates, leaderboards, trends, skill matrices,
call cards and agent-versus-company comparisons as Spark DataFrames.
"""

__version__ = "0.1.0"
