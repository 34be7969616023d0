"""gazette: Spark jobs for an article service's articles, votes and request log.

The library turns the service's tables (accounts, articles, reactions, the raw
request log and the id counter) into role-scoped engagement views,
permission-checked bulk changes, token audits and an ordered replay of the
request log, in batch or with Structured Streaming. Everything is expressed
as DataFrame operations so Catalyst can prune, push down and plan the joins.
"""

__version__ = "0.1.0"
