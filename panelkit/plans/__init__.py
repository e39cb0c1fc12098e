"""The dashboard's tables as DataFrame plans over the raw inputs."""
