"""Plans: the procure-to-pay event extractors and the object-centric log."""
