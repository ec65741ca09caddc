"""vacancyscope: job-vacancy analytics as Spark DataFrame jobs.

Turns landed job-search responses into deduplicated vacancy snapshots,
computes skill demand and the distribution of work schedules and experience
levels, and produces ranked top-k reports.  Everything runs on the caller's
Spark session; see the subpackages:

* :mod:`vacancyscope.functions`  column expressions (JSON decoding, windows, URLs)
* :mod:`vacancyscope.operators`  DataFrame-to-DataFrame operators
* :mod:`vacancyscope.sources`    reading input tables, stored tables, fetching
* :mod:`vacancyscope.plans`      pipelines that store results, runnable jobs
* :mod:`vacancyscope.streaming`  the same work as continuously running queries
"""

__version__ = "0.1.0"
