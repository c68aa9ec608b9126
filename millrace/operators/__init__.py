"""DataFrame transformations shared by the streaming and batch jobs."""
