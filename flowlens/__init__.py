"""flowlens: intrusion analytics over network-flow tables, written for Apache Spark.

The package is a set of DataFrame-in, DataFrame-out operators that chain with
``DataFrame.transform``:

* ``flowlens.sources``    readers and writers for flow tables, CSV exports, rank and metric files
* ``flowlens.functions``  column expressions shared by many operators (labels, keyed draws, rules, time)
* ``flowlens.operators``  cleaning, profiling, sampling, host graphs and PageRank, metrics,
                          MLlib feature pipelines and classifiers, record sealing and verdicts
* ``flowlens.streaming``  Structured Streaming jobs over the flow topic
* ``flowlens.plans``      complete jobs that read a folder of tables and return a result DataFrame
"""

__version__ = "0.1.0"
