"""Chart data, chart specifications and auditing of published charts."""
