"""Tests for logtally. All log lines, names and secrets in them are synthetic."""
