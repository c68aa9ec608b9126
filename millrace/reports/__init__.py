"""Reports over the ``job_runs`` and ``batch_log`` tables written by ``RunRecorder``."""
