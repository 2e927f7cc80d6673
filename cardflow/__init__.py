"""cardflow: turn folders of card statements into analysis-ready Spark tables.

The library is a set of ``DataFrame -> DataFrame`` operators (``operators``),
readers for the landing folder and the stored tables (``sources``), column
expressions shared by the operators (``functions``), composed batch jobs that
read and write a warehouse (``plans``) and Structured Streaming jobs
(``streaming``).  Everything runs as Spark plans; the only Python that runs on
executors is the optional PDF page decoder.
"""

__version__ = "0.1.0"
