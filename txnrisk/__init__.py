"""txnrisk: fraud analytics on labelled transaction tables, written for Spark.

The package profiles labelled transfers, ranks features by information gain,
trains and applies multiway information-gain decision trees, runs MLlib tree
and forest baselines, and evaluates predictions, all as DataFrame jobs.

Layout:
    sources    reading the transfer tables and raw CSV uploads
    functions  column expressions (keyed hashes, text parsing, entropy terms)
    operators  reusable DataFrame operators (binning, gain, splits, trees, metrics)
    plans      end-to-end jobs that read a data folder and return a DataFrame
    streaming  Structured Streaming jobs over the transfer and score feeds
"""

__version__ = "0.1.0"
