"""Jobs about what users do on the web shop, from its events."""
