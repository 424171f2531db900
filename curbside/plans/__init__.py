"""The fleet jobs as DataFrame-to-DataFrame plans."""
