"""Everything that touches storage: the landing folder, stored tables and the shared work folder."""
