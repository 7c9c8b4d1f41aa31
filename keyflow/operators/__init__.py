"""DataFrame -> DataFrame operators over keyed records."""
