"""reelflow: Spark jobs for a short-video platform's raw logs and crawls.

The package turns the raw interaction log, crawled video / profile / comment
snapshots, follow events and live-gift orders into clean tables and analytics,
written as DataFrame and Structured Streaming code so that Catalyst plans the
work and it scales with the cluster.

Layout:
    sources/    declared schemas, readers and table writers
    functions/  column expressions (local dates, text normalisation, parsing)
    operators/  reusable DataFrame operators (dedup, top-n, sessions, graphs, merge)
    plans/      the jobs: each builds one output from the raw tables
    streaming/  Structured Streaming versions of the ingest and windowed jobs
"""

LOCAL_TZ = "Asia/Shanghai"
