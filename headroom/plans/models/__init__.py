"""Models fitted on the datasets: conversion factors, exposure, default probability and usage segments."""
