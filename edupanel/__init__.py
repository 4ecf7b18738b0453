"""edupanel: Spark-native analytics for public education funding, exam results and university access.

The package turns the raw deliveries of a national education study (exam microdata, university
application files, treasury transfer reports, voluntary-grant listings and a monthly inflation
series) into curated tables and municipality-by-year panels, and provides DataFrame operators for
descriptive statistics, hypothesis tests, regression, classification and clustering on top of them.

Layout:
    functions  column expressions (name folding, currency cleaning, code books, flags)
    sources    table loading, report-file parsing, sinks
    operators  reusable DataFrame -> DataFrame operators (aggregates, windows, statistics, models)
    plans      end-to-end jobs, one function per report or curated table
    streaming  incremental ingestion of landing files with Structured Streaming
"""

__version__ = "0.1.0"
