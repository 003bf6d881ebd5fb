"""canvasflow: Spark-native analytics for the event log of a shared pixel canvas.

Each row of the log records who painted which pixel, in what colour and when.
The package turns that log into reports (colour frequency, most edited pixels,
most active users, hourly activity, hourly colour rankings), spatial views
(heat maps, contested zones, the canvas at an instant, community drawings),
user behaviour (sessions, cooldown breaks, retention), data-quality checks,
sketches and streaming jobs.  Everything is a ``DataFrame -> DataFrame``
function built from Spark's own expressions, so Catalyst prunes, pushes down
and plans the work; I/O sits at the edges in ``canvasflow.sources``.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "session"]
