"""Data quality audits of the feed and its loads. Audit findings never block a layer."""
