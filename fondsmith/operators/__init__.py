"""Generic distributed operators with no archive-specific logic.

Each operator returns exact results and keeps its work distributed under heavy key skew.
"""
