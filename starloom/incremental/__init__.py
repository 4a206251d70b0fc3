"""Incrementally loaded tables that rewrite only the partitions an extract affects, plus historical views."""
