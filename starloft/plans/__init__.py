"""The warehouse's batch jobs, by layer.

Every job takes a session and the folder of the delivered tables, and returns its result. Jobs that store tables
also take `warehouse_dir`; without it they start a new warehouse in the cluster's shared folder.
"""
