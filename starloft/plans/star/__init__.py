"""The dimensional data store (DDS): dimensions and facts."""
