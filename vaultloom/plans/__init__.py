"""Batch jobs that apply the operators to the stored tables of a warehouse."""
