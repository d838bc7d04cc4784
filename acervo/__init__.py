"""Spark pipelines for indexing and searching help-centre pages and support tickets."""

from acervo.session import get_session, prepare

__all__ = ["get_session", "prepare"]
