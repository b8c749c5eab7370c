"""The jobs of the four workloads, as functions of a session and a folder of input tables."""
