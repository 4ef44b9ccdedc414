"""Jobs: the service's analytics expressed as DataFrame plans."""
