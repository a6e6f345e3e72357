"""Sources and sinks: quote providers, staging files and stored tables."""
