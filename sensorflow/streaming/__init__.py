"""Structured Streaming forms of the feed and text operators.

Sources are landing folders of feed (or text-line, or topic-record) files read
with a fixed schema; ``maxFilesPerTrigger`` bounds each micro-batch, which also
bounds how many rows of one hot key a stateful task sees at once.  Time is
carried as data (``arrival_ms``), so every stream can be replayed and equals
its batch counterpart.  The end of a finite replay is signalled with a clock
tick (see ``sensorflow.streaming.sources.close_feed``), which advances the
watermark so that open windows and pending timers are emitted as if the feed
had stayed open.
"""
