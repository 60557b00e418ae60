"""DataFrame -> DataFrame building blocks. Key, time and measure columns are
parameters, so the same operator serves batch and streaming inputs."""
