"""postpulse: a PySpark analytics engine for large collections of short social-media posts.

The package is a library of ``DataFrame -> DataFrame`` operators and ``Column`` helpers,
grouped as:

* ``postpulse.sources``   - declared schemas, table readers, lossless CSV, model storage
* ``postpulse.functions`` - column expressions: date parsing, text cleaning, lexicon
                            matching, label codes, word-id sequences
* ``postpulse.operators`` - labelling, lemmatizing, trend, topic, term and validation operators
* ``postpulse.plans``     - end-to-end jobs and named queries over a folder of tables
* ``postpulse.streaming`` - Structured Streaming versions of the labelling and counting jobs

Importing the package creates no Spark session and changes no setting.
"""

__version__ = "0.1.0"
