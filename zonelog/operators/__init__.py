"""Table operators over typed DNS records and access log records."""
