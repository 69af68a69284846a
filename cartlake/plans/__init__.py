"""Batch jobs that build, update and deliver the silver and gold layers."""
