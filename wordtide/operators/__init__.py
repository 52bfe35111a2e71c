"""``DataFrame -> DataFrame`` building blocks; each composes with ``df.transform``."""
