"""Structured Streaming: exactly-once sinks, restart-safe runs, keyed state with timers,
early window results, refreshing joins and batched loads into external stores.

Every function here takes a streaming DataFrame built with the rest of the
library (the same expressions run on batch frames) and a checkpoint folder.
Checkpoints and output folders must sit on shared storage on a cluster; the
jobs in ``streamfold.plans`` put them under the session's
``spark.checkpoint.dir``.
"""
