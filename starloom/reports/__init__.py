"""Business reports. Each takes a `Star`, derived or stored, or the cleansed sales lines."""
