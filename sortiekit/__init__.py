"""sortiekit: Spark-native cleaning, reconciliation and reporting of air-mission records.

The package turns raw, hand-keyed mission sheets and CSV export files into a clean
serving table, a weight-anomaly report for domain reviewers, and a family of
tonnage reports. Everything is expressed as DataFrame transformations so Catalyst
plans it and the work scales out with the data.

Layout:
    functions/  Column-level building blocks (dates, name rules, exact sums, CSV fields)
    operators/  DataFrame -> DataFrame building blocks (cleaning, reconciliation,
                ranking, deduplication, graphs, clustering, sampling, models)
    sources/    Readers and sinks (mission tables, CSV exports, report file, serving table)
    plans/      End-to-end jobs and report queries over a data directory
    streaming/  Structured Streaming versions of the keying-stream jobs
"""

__version__ = "0.1.0"
