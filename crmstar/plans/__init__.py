"""Job plans: the star-schema build graph and one entry point per job."""
