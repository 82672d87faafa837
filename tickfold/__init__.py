"""tickfold: daily market reports from intraday price bars, on Spark.

The library turns intraday bars (one line per security and minute, as
delivered in hourly CSV files) into per-security daily reports, keeps a
ledger of processed dates so that each run resumes at the earliest gap, and
offers the analytics a market-data team runs next to the report: rollups,
rolling measures, data-quality checks, file-delivery audits and streaming
versions of the core reductions.

Everything is expressed with the DataFrame API so that Catalyst plans the
work; Python runs inside tasks only where a recursion or a small numeric
kernel has no built-in equivalent.
"""

__version__ = "0.1.0"

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
