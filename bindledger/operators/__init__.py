"""Business rules implemented as DataFrame transforms, shared by batch and streaming jobs."""
