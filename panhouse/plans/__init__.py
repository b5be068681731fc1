"""Restartable batch jobs. Each takes storage locations, writes one layer and returns counts."""
