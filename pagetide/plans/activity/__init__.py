"""Page creation activity by user, content type, domain and time over the full history."""
