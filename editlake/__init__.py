"""Analytics on a multi-wiki change feed, using Bronze, Silver and Gold tables on Apache Spark."""
