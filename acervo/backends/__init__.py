"""Pluggable backends for web access, hosted document models and local encoders."""
