"""Health analytics for a fleet of databases, as PySpark jobs."""

from fleetvitals.session import build_session
from fleetvitals.sources.fleet import Fleet

__all__ = ["Fleet", "build_session"]
