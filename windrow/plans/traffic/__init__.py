"""Reports, estimates and models for request traffic."""
