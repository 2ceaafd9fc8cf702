"""Structured Streaming jobs. Each job runs to the end of the available input
(``availableNow``), keeps its progress and state in a checkpoint folder and
can be stopped and restarted at any point without loss or double counting."""
