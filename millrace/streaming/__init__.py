"""Processing steps for streaming jobs. Each is a ``Sink``, so they can be chained in one stream."""
