"""Sinks and intermediate results on the cluster's shared file system.

Results are written to new directories and then published atomically, so an interrupted run never
exposes partial output and data from earlier runs is never deleted.
"""
