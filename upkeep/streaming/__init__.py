"""Keeping the hourly summary and the request run current as samples and request files arrive."""
